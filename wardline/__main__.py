from wardline.cli import main

main()
